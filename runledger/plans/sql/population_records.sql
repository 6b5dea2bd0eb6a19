-- uses: parsed_population_lines
SELECT * EXCLUDE (well_formed) FROM parsed_population_lines WHERE well_formed
