SELECT DISTINCT page_id, stable_revid, revid,
       'Task 65: Automatically accept, no net change' AS reason
FROM pending_changes
JOIN revision AS accepted ON accepted.rev_id = stable_revid
JOIN revision AS waiting ON waiting.rev_id = revid
WHERE diff_size = 0 AND accepted.rev_text = waiting.rev_text
