-- The two-letter code of each state or union territory.
SELECT *
FROM (VALUES
    ('Delhi', 'DL'), ('Maharashtra', 'MH'), ('Uttar Pradesh', 'UP'), ('Gujarat', 'GJ'),
    ('Rajasthan', 'RJ'), ('Kerala', 'KL'), ('Punjab', 'PB'), ('Karnataka', 'KA'),
    ('Madhya Pradesh', 'MP'), ('Odisha', 'OR'), ('Chandigarh', 'CH'), ('West Bengal', 'WB'),
    ('Sikkim', 'SK'), ('Andhra Pradesh', 'AP'), ('Assam', 'AS'), ('Jammu and Kashmir', 'JK'),
    ('Puducherry', 'PY'), ('Uttarakhand', 'UK'), ('Himachal Pradesh', 'HP'), ('Tamil Nadu', 'TN'),
    ('Goa', 'GA'), ('Telangana', 'TG'), ('Chhattisgarh', 'CG'), ('Jharkhand', 'JH'), ('Bihar', 'BR')
) AS codes (sent_state, code)
