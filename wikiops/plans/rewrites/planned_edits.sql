-- uses: fix_stub_names, disable_draft_categories, release_closed_cases, reset_sandbox_pages
SELECT page_id, job, title, base_rev_id, new_text, changed
FROM (
    SELECT 'fix_stub_names' AS job, * FROM fix_stub_names
    UNION ALL BY NAME SELECT 'disable_draft_categories' AS job, * FROM disable_draft_categories
    UNION ALL BY NAME SELECT 'release_closed_cases' AS job, * FROM release_closed_cases
    UNION ALL BY NAME SELECT 'reset_sandbox_pages' AS job, * FROM reset_sandbox_pages
)
