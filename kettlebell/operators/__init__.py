"""Generic DataFrame operators; none of them knows about gyms or workouts."""
