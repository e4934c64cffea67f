-- uses: judged_redirect_saves
SELECT time_bucket(INTERVAL 15 MINUTE, rc_timestamp, 'UTC') AS window_start,
       count(*) AS arrived,
       count(*) FILTER (reason = 'Autopatrol redirect') AS by_trust,
       count(reason) - by_trust AS by_rule,
       count(*) - count(reason) AS left_over
FROM judged_redirect_saves
GROUP BY window_start
