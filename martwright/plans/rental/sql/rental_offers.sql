-- Each staged record with the mark that it must exceed, which is null in its feed's first load.
WITH staged AS (
    SELECT 'booking' AS feed, row_no, booking_id AS record_key, created_at, loaded_at
    FROM rental_bookings
    UNION ALL
    SELECT feed, row_no, if(feed = 'host', host_id, listing_id)::TEXT, created_at, loaded_at
    FROM rental_masters
    WHERE feed IN ('listing', 'host')
), loads AS (
    SELECT feed, loaded_at, max(created_at) AS newest FROM staged GROUP BY ALL
), marks AS (
    SELECT this.feed, this.loaded_at,
        greatest(
            coalesce(first(prior.newest ORDER BY prior.loaded_at), TIMESTAMP '1900-01-01'),
            max(prior.newest)
        ) AS mark
    FROM loads AS this
    JOIN loads AS prior ON prior.feed = this.feed AND prior.loaded_at < this.loaded_at
    GROUP BY this.feed, this.loaded_at
)
SELECT * FROM staged LEFT JOIN marks USING (feed, loaded_at)
