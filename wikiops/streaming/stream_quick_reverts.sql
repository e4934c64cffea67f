-- uses: feed_saves
WITH known AS (
    SELECT rev_id, rev_text FROM revision UNION SELECT rc_this_oldid, rc_text FROM feed_saves
)
SELECT edit.rc_id AS edit_rc_id, revert.rc_id AS revert_rc_id, edit.rc_cur_id AS page_id,
       edit.rc_last_oldid AS restored_rev_id, revert.rc_timestamp AS reverted_at
FROM feed_saves AS edit
JOIN feed_saves AS revert
  ON revert.rc_cur_id = edit.rc_cur_id AND revert.rc_last_oldid = edit.rc_this_oldid
JOIN known ON rev_id = edit.rc_last_oldid AND rev_text = revert.rc_text
WHERE edit.rc_text <> revert.rc_text
  AND epoch(revert.rc_timestamp) - epoch(edit.rc_timestamp) BETWEEN 0 AND 15 * 60
