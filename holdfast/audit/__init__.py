"""Data quality audits of defects in the raw tables and how staging handles them."""
