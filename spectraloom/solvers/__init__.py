"""Run user-supplied solver functions over designs and cosmologies."""
