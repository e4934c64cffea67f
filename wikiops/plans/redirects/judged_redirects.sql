-- uses: triaged_redirects, title_rules, trusted_names
SELECT *, if(listed, 'Autopatrol redirect', rule) AS reason
FROM (SELECT *, user_name IN (FROM trusted_names) AS listed FROM triaged_redirects)
LEFT JOIN title_rules USING (title, target)
