-- Each membership with the maintenance words that its category's name holds.
SELECT *,
       list_filter(
           ['AfC', 'raft', 'Pages', 'pages', 'edirect', 'CS1', 'deletion', 'rticles', 'emplate',
            'with', 'tracking', 'nfobox'],
           lambda word: contains(cl_to, word)
       ) AS words
FROM categorylinks LEFT JOIN wiki_page ON page_id = cl_from
