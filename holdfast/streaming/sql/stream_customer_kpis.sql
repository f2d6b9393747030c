FROM {fct_customer_kpis}
