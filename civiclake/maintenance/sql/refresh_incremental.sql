-- An incremental refresh must give what a full one gives.
FROM ${refresh_new_deliveries}
