SELECT region, alder, civilstand, kon, ar, val, delivery_id, published_at
FROM population_cube
WHERE measure = 'BE0101N1'
