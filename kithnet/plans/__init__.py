"""Query plan helpers shared by the operators: salted joins, rankings and materialization."""
