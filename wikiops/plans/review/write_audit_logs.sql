-- uses: patrol_redirects, unreview_unearned_autopatrols
SELECT 'Redirects.json' AS log_name,
       row_number() OVER (ORDER BY page_id, user_name) AS pos,
       to_json({pageid: page_id, title: title, target: target, user: user_name, reason: reason})
           ::VARCHAR AS entry
FROM patrol_redirects
UNION ALL
SELECT 'Unreviewed.json',
       row_number() OVER (ORDER BY page_id, user_name),
       to_json({pageid: page_id, title: title, user: user_name})::VARCHAR
FROM unreview_unearned_autopatrols
