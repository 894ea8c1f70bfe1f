-- Registry hospitals of the Ridgeway and Bayfield networks.
SELECT * FROM hospital_registry WHERE network IN ('ridgeway', 'bayfield')
