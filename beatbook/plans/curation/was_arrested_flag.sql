-- uses: curated_crime
SELECT dr_no, was_arrested FROM curated_crime
