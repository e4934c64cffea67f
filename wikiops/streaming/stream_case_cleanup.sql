-- uses: feed_saves, texts_with_released_holds
SELECT rc_id, rc_cur_id AS page_id, rc_this_oldid AS base_rev_id, released, new_text
FROM feed_saves JOIN texts_with_released_holds ON old_text = rc_text
WHERE rc_namespace = 4
  AND split_part(rc_title, '/', 1) = 'Dispute_resolution_noticeboard'
  AND new_text <> old_text
