SELECT * FROM {{funnel}}
