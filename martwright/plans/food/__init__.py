"""Food delivery: nine CSV feeds to typed hubs, SCD2 dimensions, a fact table and revenue KPIs."""
