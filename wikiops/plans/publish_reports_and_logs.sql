-- uses: render_report_pages, write_audit_logs
SELECT job, 'Project:Database reports/' || subpage AS target_page,
       'Task ' || task || ': Update database report' AS summary,
       (count(*) - 5) // 2 AS entries, (sum(strlen(line) + 1) - 1)::BIGINT AS text_bytes
FROM (VALUES
    ('draft_polluted_categories', 'Polluted categories (2)', 28),
    ('populated_container_categories', 'Polluted categories (3)', 30),
    ('populated_disambiguation_categories', 'Polluted categories (4)', 59),
    ('linked_orphans', 'Orphans with incoming links', 55)
) reports(job, subpage, task)
JOIN render_report_pages ON report = job
GROUP BY job, subpage, task
UNION ALL
SELECT job, 'User:Maintenance bot/' || log_name, summary, count(entry),
       strlen('[' || coalesce(string_agg(entry, ','), '') || ']')
FROM (VALUES
    ('patrol_redirects', 'Redirects.json', 'Redirects to patrol (bot)'),
    ('unreview_unearned_autopatrols', 'Unreviewed.json', 'Logging pages unreviewed (bot)')
) logs(job, log_name, summary)
LEFT JOIN write_audit_logs USING (log_name)
GROUP BY job, log_name, summary
