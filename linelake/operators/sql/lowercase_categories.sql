SELECT event_uid, lower(league) AS league, lower(market) AS market FROM bronze_odds
