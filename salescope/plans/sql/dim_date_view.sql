-- Date dimension of observed order dates.
{{dim_date}}
