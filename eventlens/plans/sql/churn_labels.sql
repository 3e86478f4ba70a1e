SELECT * FROM {{labelled_users}}
