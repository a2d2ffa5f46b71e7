SELECT booking.*,
    listing.* EXCLUDE (run, is_final, listing_id, created_at),
    listing.created_at AS listing_created_at,
    host.* EXCLUDE (run, is_final, host_id, created_at),
    host.created_at AS host_created_at
FROM booking_states AS booking
LEFT JOIN listing_states AS listing
    ON listing.run = booking.run AND listing.listing_id = booking.listing_id
LEFT JOIN host_states AS host ON host.run = booking.run AND host.host_id = listing.host_id
