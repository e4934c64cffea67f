-- uses: draft_polluted_categories, populated_container_categories
-- uses: populated_disambiguation_categories, linked_orphans
WITH reports(report, intro, header, cells) AS (
    SELECT 'draft_polluted_categories',
           'Categories that contain pages in the (main) namespace and the draft namespaces',
           '! Category !! Drafts', list(':Category:' || category || ']] || ' || drafts ORDER BY pos)
    FROM draft_polluted_categories
    UNION ALL
    SELECT 'populated_container_categories', 'Container categories that contain pages',
           '! Category !! Pages', list(':Category:' || category || ']] || ' || members ORDER BY pos)
    FROM populated_container_categories
    UNION ALL
    SELECT 'populated_disambiguation_categories', 'Disambiguation categories that contain pages',
           '! Category !! Pages', list(':Category:' || category || ']] || ' || members ORDER BY pos)
    FROM populated_disambiguation_categories
    UNION ALL
    SELECT 'linked_orphans', 'Pages tagged as orphans with 2 or more incoming links',
           '! Page !! Links', list(title || ']] || ' || links ORDER BY pos)
    FROM linked_orphans
), documents AS (
    SELECT report,
           [intro || '; data as of <onlyinclude>~~~~~</onlyinclude>. Updated by ~~~.', '',
            '{| class="wikitable sortable" ', header]
           || flatten(list_transform(coalesce(cells, []), lambda cell: ['|-', '| [[' || cell]))
           || ['|}'] AS lines
    FROM reports
)
SELECT report, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line FROM documents
