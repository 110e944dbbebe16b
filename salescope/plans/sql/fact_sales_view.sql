-- Line-level sales fact of non-pending orders.
{{fact_sales}}
