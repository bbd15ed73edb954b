-- uses: deploy_builds
FROM deploy_builds
