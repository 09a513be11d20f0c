-- Each landed actor row, once per source row with its key.
SELECT raw_actor.* FROM raw_actor JOIN actor ON raw_actor.actor_id = actor.actor_id
