-- uses: feed_saves, snippet_targets, title_rules, trusted_names
SELECT rc_id, rc_timestamp, rc_cur_id AS page_id, rc_this_oldid AS rev_id, title, target,
       rc_user_text AS user_name,
       if(rc_user_text IN (FROM trusted_names), 'Autopatrol redirect', rule) AS reason
FROM (SELECT *, replace(rc_title, '_', ' ') AS title FROM feed_saves WHERE rc_namespace = 0)
JOIN snippet_targets ON snippet = rc_snippet
LEFT JOIN title_rules USING (title, target)
