SELECT * FROM ${silver_beneficiary_satisfaction}
