-- uses: judged_redirect_saves
SELECT * EXCLUDE (rc_timestamp) FROM judged_redirect_saves WHERE reason IS NOT NULL
