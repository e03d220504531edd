"""Models trained on the star schema. Each first reduces the facts to weighted aggregates and iterates only on those."""
