-- uses: neighbour_levels
SELECT * EXCLUDE (month, split, next_level) FROM neighbour_levels WHERE center + north + south + east + west > 0
