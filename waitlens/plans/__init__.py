"""Jobs with side effects: seeding, loading, snapshot refresh, exports and the SQL surface."""
