SELECT row_number() OVER (ORDER BY camis) AS restaurant_id, camis FROM ${dim_restaurant}
