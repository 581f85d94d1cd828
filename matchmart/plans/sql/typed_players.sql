-- Every players row with its cells read as their kinds.
SELECT try_cast(regexp_replace(COLUMNS('_id$'), '\D', '', 'g') AS BIGINT),
       player_name, country, opponent,
       nullif(trim(team, ' '), '') AS team_name,
       nullif(trim(opponent, ' '), '') AS opponent_name,
       nullif(trim(COLUMNS('^(event_name|map_)'), ' '), ''),
       try_cast(regexp_replace(COLUMNS('(kills|assists|deaths)$'), '\D', '', 'g') AS INTEGER),
       try_cast(regexp_replace(COLUMNS('(kast|adr|rating)$'), '^\D*$|[^\d.-]', '', 'g')
                AS DECIMAL(18, 6))
FROM players
