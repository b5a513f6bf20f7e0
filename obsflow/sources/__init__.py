"""Input sources: their schemas and the validation rules that determine what can be loaded."""
