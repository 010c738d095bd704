-- uses: stratified_incidence_all_cohorts
SELECT * FROM stratified_incidence_all_cohorts WHERE person_count IS NOT NULL
