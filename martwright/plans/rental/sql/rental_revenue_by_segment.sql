SELECT country, city, price_per_night_tag, response_rate_quality, count(*) AS bookings,
    count(DISTINCT listing_id) AS listings, sum(total_amount)::DECIMAL(33, 2) AS stay_revenue,
    sum(service_fee)::DECIMAL(22, 2) AS service_fees,
    sum(cleaning_fee)::DECIMAL(22, 2) AS cleaning_fees
FROM rental_wide
GROUP BY ALL
