-- Every record of the nine feeds, as its list of fields with null tokens read as null.
WITH sent AS (
    SELECT feed, loaded_at, row_no, src_file, createddate, modifieddate,
        CASE feed
            WHEN 'location' THEN [locationid, city, state, zipcode, activeflag]
            WHEN 'restaurant' THEN [restaurantid, name, cuisinetype, pricing_for_2,
                restaurant_phone, operatinghours, locationid, activeflag, openstatus, locality,
                restaurant_address, latitude, longitude]
            WHEN 'customer' THEN [customerid, name, mobile, email, loginbyusing, gender, dob,
                anniversary, preferences]
            WHEN 'customer-address' THEN [addressid, customerid, flatno, houseno, floorno, building,
                landmark, locality, city, state, pincode, coordinates, primaryflag, addresstype]
            WHEN 'menu' THEN [menuid, restaurantid, itemname, description, price, category,
                availability, itemtype]
            WHEN 'delivery-agent' THEN [deliveryagentid, name, phone, vehicletype, locationid,
                status, gender, rating]
        END AS business
    FROM food_masters
    UNION ALL
    SELECT 'orders', loaded_at, row_no, src_file, createddate, modifieddate,
        [orderid, customerid, restaurantid, orderdate, totalamount, status, paymentmethod]
    FROM food_orders
    UNION ALL
    SELECT 'order-items', loaded_at, row_no, src_file, createddate, modifieddate,
        [orderitemid, orderid, menuid, quantity, price, subtotal]
    FROM food_order_items
    UNION ALL
    SELECT 'delivery', loaded_at, row_no, src_file, createddate, modifieddate,
        [deliveryid, orderid, deliveryagentid, deliverystatus, estimatedtime, addressid,
            deliverydate]
    FROM food_deliveries
)
SELECT feed, loaded_at, row_no, src_file,
    [$text(sent_value) FOR sent_value IN business || [createddate, modifieddate]] AS f
FROM sent
WHERE business IS NOT NULL
