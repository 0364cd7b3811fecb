SELECT month, records, modules, sum(records) OVER (ORDER BY month) AS cumulative
FROM (SELECT CAST(date_trunc('month', timezone('UTC', date_init)) AS DATE) AS month,
             count(*) AS records, count(DISTINCT module) AS modules
      FROM ir_model_data WHERE date_init IS NOT NULL GROUP BY 1)
