SELECT * FROM population_cube
WHERE civilstand IN ('OG', 'G', 'SK') AND kon IN ('1', '2')
