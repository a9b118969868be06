-- uses: versioned_append_and_evolve
FROM versioned_append_and_evolve WHERE serious_flag = 'Y'
