-- Compared pairs with the margin and probability that one saved model gives them.
WITH valued AS (
    SELECT *,
        MAP {
            'name_sim': name_sim, 'street_sim': street_sim, 'category_sim': category_sim,
            'lat_eq': lat_eq, 'lon_eq': lon_eq, 'phone_sim': if($pass_no = 1, phone_sim, NULL),
            'address_sim': if($pass_no = 2, address_sim, NULL),
            'house_number_sim': if($pass_no = 2, house_number_sim, NULL)
        } AS feature_values,
        (
            SELECT list(struct_pack(tests, weight)) FROM model_leaves
            WHERE model_version = $version AND pass_no = $pass_no AND isfinite(weight)
        ) AS leaves
    FROM $features
)
SELECT * EXCLUDE (feature_values, leaves),
    coalesce(list_sum(list_transform(leaves, lambda leaf: if(
        len(leaf.tests) = len(list_filter(leaf.tests, lambda test:
            NOT isnan(test.cut) AND (feature_values[test.feature] < test.cut) = test.below
        )), leaf.weight, 0
    ))), 0) AS margin,
    round(1 / (1 + exp(-margin)), 9) AS probability
FROM valued
