-- The date extract read back: the observed-date dimension.
{{dim_date}}
