SELECT * EXCLUDE (journeys), len(journeys)::INTEGER AS journey_count FROM {{parsed_page_lines}}
