-- Revenue, priced sales, mean rating and mean freight per state.
SELECT * EXCLUDE (ticket_medio) FROM ${state_figures}
