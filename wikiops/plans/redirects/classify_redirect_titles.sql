-- uses: judged_redirects
SELECT page_id, title, target, rule FROM judged_redirects
