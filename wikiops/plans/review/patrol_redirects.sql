-- uses: judged_redirects
SELECT page_id, title, target, user_name, reason
FROM judged_redirects
WHERE reviewed = 0 AND reason IS NOT NULL
