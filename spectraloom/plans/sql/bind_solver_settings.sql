SELECT config_id, solver, flavor,
    if(solver = 'a', 100 * h, h) AS hubble,
    omega_b, omega_cdm, n_s, a_s, tau, m_nu, n_ncdm,
    if(solver = 'a', 3.046, n_ur) AS n_species,
    0.05::DOUBLE AS k_pivot,
    if(solver = 'a', 2, 5)::DOUBLE AS k_max,
    flavor = 'nonlinear' AS use_nonlinear,
    CASE WHEN redshifts IS NOT NULL
        THEN coalesce(array_to_string([printf('%.6f', z) FOR z IN redshifts IF isfinite(z)], ','), '') END AS z_list
FROM solver_configs, unnest(['a', 'b']) AS solvers(solver), unnest(['linear', 'nonlinear']) AS flavors(flavor)
