-- uses: new_user_cohort
SELECT DISTINCT * FROM new_user_cohort
