SELECT * EXCLUDE (company_name) FROM {fct_customer_kpis}
