-- uses: versioned_append_and_evolve
SELECT * RENAME (reaction AS reaction_term) FROM versioned_append_and_evolve
