SELECT * FROM (
  SELECT region, alder, civilstand, kon, ar, measure, val, delivery_id,
    CASE
      WHEN region IS NULL OR alder IS NULL OR civilstand IS NULL OR kon IS NULL
           OR ar IS NULL OR measure IS NULL THEN 'null_dimension'
      WHEN civilstand NOT IN ('OG', 'G', 'SK', 'ÄNKL') OR kon NOT IN ('1', '2')
           OR measure NOT IN ('BE0101N1', 'BE0101N2')
           OR NOT regexp_full_match(alder, '0|[1-9][0-9]?|100\+')
           OR NOT regexp_full_match(ar, '[0-9]{4}') THEN 'unknown_code'
      WHEN val IS NULL OR NOT regexp_full_match(trim(val), '[+-]?[0-9]+') THEN 'bad_value'
    END AS reason
  FROM population_cube
)
WHERE reason IS NOT NULL
