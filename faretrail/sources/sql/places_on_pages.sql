-- Every place on the pages of the raw lines, without its document.
SELECT * EXCLUDE (journeys), len(journeys)::INTEGER AS journey_count,
       unnest(CASE WHEN len(journeys) > 0 THEN range(len(journeys)) ELSE [-1] END)::INTEGER AS pos
FROM {{pages_of_lines}}
