-- uses: current_texts
SELECT lt_id,
       MAP {0: '', 1: 'Talk:', 2: 'User:', 3: 'User talk:', 4: 'Project:', 6: 'File:',
            10: 'Template:', 14: 'Category:', 118: 'Draft:'}[lt_namespace]
           || replace(lt_title, '_', ' ') AS full_title,
       page_id, page_latest AS rev_id, page_text
FROM linktarget LEFT JOIN current_texts ON page_namespace = lt_namespace AND page_title = lt_title
