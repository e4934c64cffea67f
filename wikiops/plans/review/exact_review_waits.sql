-- The sorted waits whose quantiles approx_review_wait_quantiles estimates.
SELECT date_trunc('month', timezone('UTC', ptrp_created))::DATE AS created_month,
       page_is_redirect = 1 AS is_redirect,
       list_sort(list((epoch_us(ptrp_reviewed_updated) - epoch_us(ptrp_created)) // 1000000))
           AS waits
FROM pagetriage_page JOIN wiki_page ON page_id = ptrp_page_id
WHERE page_namespace = 0 AND ptrp_reviewed IN (1, 2) AND ptrp_reviewed_updated >= ptrp_created
GROUP BY ALL
