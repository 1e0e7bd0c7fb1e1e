"""Reports for fraud analysts and business stakeholders."""
