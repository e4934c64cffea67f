-- uses: judged_redirects
SELECT coalesce(reason, 'none') AS reason,
       count(*) AS redirects,
       count(*) FILTER (reviewed = 0) AS unreviewed,
       count(*) FILTER (flagged) AS flagged,
       count(DISTINCT user_name) AS editors,
       count(*) FILTER (flagged) / count(*) AS flagged_share
FROM judged_redirects
GROUP BY 1
