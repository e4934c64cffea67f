-- uses: accept_unchanged_pending
SELECT page_id, stable_revid, revid FROM accept_unchanged_pending
