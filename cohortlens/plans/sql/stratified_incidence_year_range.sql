-- uses: stratified_incidence
SELECT * FROM stratified_incidence WHERE index_year BETWEEN 2012 AND 2019
