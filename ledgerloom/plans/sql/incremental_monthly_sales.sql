-- The incrementally maintained monthly trend ends equal to the batch monthly trend.
SELECT * FROM ({sql_sales_by_month}) m
