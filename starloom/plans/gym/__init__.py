"""Gym warehouse jobs that stage and clean turnstile records, load them as visit facts and analyse them."""
