SELECT * FROM {{ordered_history}}
