SELECT DISTINCT * FROM recentchanges WHERE rc_type IN ('new', 'edit')
