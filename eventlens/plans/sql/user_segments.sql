SELECT * FROM {{segments}}
