SELECT unnest(['low_income', 'hypertension', 'diabetes', 'substance_use_disorder']) AS flag
