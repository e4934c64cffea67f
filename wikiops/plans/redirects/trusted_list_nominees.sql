-- uses: judged_redirects
SELECT user_name,
       count(*) AS redirects,
       count(*) FILTER (flagged) AS flagged,
       count(*) FILTER (reviewed = 0 AND rule IS NULL) AS reviews_saved
FROM judged_redirects
WHERE NOT listed AND user_name IN (SELECT actor_name FROM actor WHERE actor_user IS NOT NULL)
GROUP BY user_name
HAVING count(*) >= 5 AND 10 * count(*) FILTER (flagged) <= count(*)
